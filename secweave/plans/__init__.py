"""The conversion pipeline: staging, the class and strategy maps, the mart, and the jobs that publish them."""

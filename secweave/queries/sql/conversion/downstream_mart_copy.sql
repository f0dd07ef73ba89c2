SELECT COLUMNS('^[A-Z].*') FROM ${crosswalk_refresh}

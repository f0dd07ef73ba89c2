from secweave.cli import main

raise SystemExit(main())

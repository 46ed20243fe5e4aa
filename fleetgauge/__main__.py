from fleetgauge.cli import main

raise SystemExit(main())

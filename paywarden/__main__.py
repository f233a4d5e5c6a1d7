from paywarden.cli import main

raise SystemExit(main())

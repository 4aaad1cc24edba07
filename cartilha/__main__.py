from cartilha.cli import main

raise SystemExit(main())

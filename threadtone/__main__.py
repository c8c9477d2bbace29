import sys

from threadtone.cli.main import main

sys.exit(main())

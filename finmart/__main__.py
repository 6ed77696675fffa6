import sys

from finmart.cli import main

sys.exit(main())

import sys

from pollcrew.cli import main

sys.exit(main())

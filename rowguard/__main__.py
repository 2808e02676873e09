import sys

from rowguard.cli import main

sys.exit(main())

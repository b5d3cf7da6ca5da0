import sys

from payvigil.cli import main

sys.exit(main())

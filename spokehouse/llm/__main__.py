import sys

from spokehouse.cli import main
from spokehouse.llm.commands import COMMANDS

sys.exit(main(functions=COMMANDS))

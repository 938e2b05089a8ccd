from emberline.cli import build_parser, main
from emberline.llm.jobs import COMMANDS

if __name__ == "__main__":
    main(parser=build_parser(COMMANDS, "emberline.llm"))

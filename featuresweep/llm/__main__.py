"""Run a corpus job from the command line."""

from featuresweep.cli import main
from featuresweep.llm import queries

if __name__ == "__main__":
    main(modules=[queries])

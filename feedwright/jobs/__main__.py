"""Job entry point for ``python -m feedwright.jobs`` and ``spark-submit``."""

from feedwright.jobs.runner import main

if __name__ == "__main__":
    main()

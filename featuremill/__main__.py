"""Entry point for ``python -m featuremill`` and for ``spark-submit``."""

from featuremill.cli import main

if __name__ == "__main__":
    main()

"""Entry point for the masking job: ``python -m cloakfeed`` or ``spark-submit cloakfeed/__main__.py``."""

from cloakfeed.app import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m rulesieve.queries``."""

from rulesieve.queries.catalogue import main

main()

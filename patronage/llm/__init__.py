"""Text corpus preprocessing for language model training.

Each operator has its own module, and ``queries`` applies them to the tables in a data directory.
The rest of the package does not depend on this subpackage.
"""

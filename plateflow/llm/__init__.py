"""Operators for preparing language-model training text: each module holds one operator with its own interface;
``queries`` applies them to a folder of tables."""

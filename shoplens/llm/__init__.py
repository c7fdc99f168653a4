"""Operators for preparing language-model training data.

Each module holds one operator working on any table with the named columns;
:mod:`shoplens.llm.queries` applies them to whole standard tables.  Nothing
else in the library imports this subpackage.
"""

"""Column expressions and vocabularies shared by the operators."""

from loanlens.functions import columns, vocab

__all__ = ["columns", "vocab"]

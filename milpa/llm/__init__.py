"""Operators for preparing language-model training data at corpus scale.

Nothing else in ``milpa`` depends on this subpackage.
"""

"""General-purpose DataFrame operators.

Stateless operators are DataFrame-to-DataFrame functions, so they work with ``df.transform``.
Operators that learn from data expose a ``fit_`` function that returns a small model with a
``transform`` method. Fit it once on the training set, then apply it to any other table or stream.
"""

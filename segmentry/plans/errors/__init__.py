"""Jobs that analyze price estimate errors.

The error of a sale, ``logerror``, is the log of the estimate minus the log of the price.
"""

"""Jobs that keep results current while order rows keep arriving.

Order, review, item and payment rows may arrive in any order and late. The
orders they touch are derived anew by the code of the batch jobs, so results
always equal those over everything received so far.
"""

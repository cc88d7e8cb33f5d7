SELECT true AS whole_transaction, true AS absolute_gap

SELECT false AS whole_transaction, false AS absolute_gap

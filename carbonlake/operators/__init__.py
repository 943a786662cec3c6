"""DataFrame-to-DataFrame operators of the carbon ledger."""

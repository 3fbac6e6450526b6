"""Cash jobs: the payment ledger, posting controls and payment-to-invoice matching."""

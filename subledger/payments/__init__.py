"""Gateway payments, tax receipts, currency conversion, and posting to the ledger and wallets."""

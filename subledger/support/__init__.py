"""Back-office jobs: user search, bulk actions and staff auditing."""

"""Access control: row-level security, access grant metrics and audit trail reporting."""

"""Job definitions: each job's inputs, backups, changes, reports and execution order."""

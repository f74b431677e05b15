"""Report writers in the line formats the analyses publish."""

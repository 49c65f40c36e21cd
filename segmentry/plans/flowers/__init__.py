"""Jobs on flower measurements. The species label is never used as a clustering feature."""

"""Key and relational operators built from DataFrame operations: ids, first-wins, top-k."""

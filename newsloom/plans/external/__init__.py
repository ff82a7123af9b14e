"""Jobs that integrate with external systems: websites, session APIs and relational databases."""

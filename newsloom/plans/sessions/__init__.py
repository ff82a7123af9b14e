"""Jobs that read, flatten and assemble session documents."""

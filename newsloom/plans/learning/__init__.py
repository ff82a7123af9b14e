"""Machine learning jobs that infer authors, sections and topics from story text."""

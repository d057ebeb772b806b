"""Source tables, their schemas, and the lake's readers and writers."""

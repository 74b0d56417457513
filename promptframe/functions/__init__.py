"""Column-level helpers: templates, tokens, text checks, chunking and reply parsing."""

"""The three model families, their shared feature encoding, and network persistence."""

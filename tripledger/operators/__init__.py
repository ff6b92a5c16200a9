"""DataFrame-to-DataFrame operators of the layers; no I/O happens here."""

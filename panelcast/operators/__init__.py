"""DataFrame-to-DataFrame operators over a whole price panel."""

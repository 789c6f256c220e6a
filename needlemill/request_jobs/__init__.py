"""Process queued search requests, each with its own pattern source, text source and options.

A failed request is reported with its failure reason and never blocks other requests.
"""

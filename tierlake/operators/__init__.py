"""DataFrame-to-DataFrame transforms.

They read and write nothing themselves.
"""

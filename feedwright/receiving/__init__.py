"""Receiver-side operators to inventory, validate, load and repair delivered bundles.

These operators take a ``files`` DataFrame with ``file_name``, ``modified_ts`` and ``content`` columns, read from an
archive table or from a folder with ``read_folder``.
"""

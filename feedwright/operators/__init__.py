"""Sender-side DataFrame operators for slicing, staging, bundling and publishing data, plus related audits."""

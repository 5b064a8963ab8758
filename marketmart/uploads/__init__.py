"""Raw, unvalidated CSV uploads from other shops, stored as one row per record.

An upload should be a complete export of the nine base tables. All uploads are parsed and validated
together at the record level, so even a single very large upload is distributed across the cluster.
"""

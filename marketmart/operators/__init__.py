"""Generic DataFrame operators with no marketplace-specific logic.

All operators return exact results under key skew, and none processes an entire group or table in a
single task.
"""

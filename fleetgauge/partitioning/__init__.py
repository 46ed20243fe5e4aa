"""Skew-tolerant windows, ranks and joins that stay parallel when one key holds most rows.

``blocks``, ``spans`` and ``joins`` partition sessions by time; ``ordering`` uses range partitioning.
"""

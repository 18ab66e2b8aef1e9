"""Graph algorithms on edge lists ``(src, dst)`` or clique tables, with string node ids.

Each algorithm iterates with Spark joins and aggregations, materializing its state to shared storage between iterations.
"""

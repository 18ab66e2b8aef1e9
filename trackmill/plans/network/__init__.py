"""The artist collaboration graph, built from shared track credits."""

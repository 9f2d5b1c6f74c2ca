"""Reusable DataFrame operators: rankings, co-credit pairs, graph iterations and sketches."""

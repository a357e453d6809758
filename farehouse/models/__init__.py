"""Models trained on trip data.

Training first aggregates similar trips into weighted groups, without sampling. The trips are scanned once, and
subsequent iterations run on the aggregates until convergence.
"""

"""The two workloads, built from the generic operators.

``campaign``: promotion campaign members, offers and the event log.
``logistics``: the order-line export, its seven warehouse tables and loads.
Every job takes a SparkSession and the folder holding the input tables.
"""

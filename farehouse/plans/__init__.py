"""DataFrame transformations for the trip model. Nothing in this package writes to a table.

Three schemas are used throughout. *Staged* rows have the staging table's columns and are not yet validated. *Trips*
are staged rows that passed every rule, renamed to the fact table's columns, so the stored fact table can be used in
their place. *Zones* are the raw rows of the zone lookup and may contain duplicate ids.
"""

"""playlake: a Spark-native lakehouse for game-store data.

Raw feeds of games, players, prices and reviews are landed as all-text tables,
snapshotted into bronze, typed and cleaned into silver, and aggregated into gold
marts. Every step is a DataFrame transformation that Catalyst plans; there is no
row-at-a-time Python in the data path.
"""

__all__ = ["session", "schemas", "jobs"]

"""Named jobs: each takes (spark, folder of tables) and returns a DataFrame."""

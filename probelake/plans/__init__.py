"""Jobs: each takes (spark, folder) and composes operators over the warehouse tables of that folder."""

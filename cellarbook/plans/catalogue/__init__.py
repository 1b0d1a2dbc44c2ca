"""Wine catalogue jobs: the cap on wines per vintage and origin, and the writes it validates."""

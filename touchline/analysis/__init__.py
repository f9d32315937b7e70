"""Historical analysis: standings, player profiles and report backtests."""

SELECT 'feed_intra_day_' || dep AS stem, * FROM exposures WHERE {{is_intraday}}

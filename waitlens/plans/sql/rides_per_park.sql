-- with: obs zones clean
SELECT park_name, tier, count(DISTINCT ride_name) AS rides FROM clean WHERE tier IS NOT NULL
GROUP BY park_name, tier

SELECT DISTINCT subscriber, topic FROM subscriptions
WHERE topic IS NULL OR topic NOT IN ('Feed', 'Delayed', 'Averages', 'Buy')

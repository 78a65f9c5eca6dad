-- The baseline's starting states, which the stream arrives at in any order.
SELECT county, last_week, l1, l2, l3 FROM seed_state WHERE profile = 'starter'

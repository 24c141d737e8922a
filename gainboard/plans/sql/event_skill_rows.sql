-- Skill rows of the event skills, matched ignoring case.
SELECT * FROM skilling WHERE lower(skill_name) IN ('firemaking', 'agility', 'mining', 'slayer')

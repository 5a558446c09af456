-- Post type codes and their display names.
FROM (VALUES
    (1, 'Question'), (2, 'Answer'), (3, 'Orphaned Tag Wiki'), (4, 'Tag Wiki Excerpt'), (5, 'Tag Wiki'),
    (6, 'Moderator Nomination'), (7, 'Wiki Placeholder'), (8, 'Privilege Wiki'), (9, 'Article'),
    (10, 'Help Article'), (12, 'Collection'), (13, 'Moderator Questionnaire Response'), (14, 'Announcement'),
    (15, 'Collective Discussion'), (17, 'Collective Collection')
) AS names(PostTypeId, type_name)

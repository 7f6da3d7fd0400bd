SELECT * EXCLUDE (profile_image), false AS is_new FROM stored_profiles
UNION ALL
SELECT author, wallet, c ->> '$.profile.name', c ->> '$.profile.pseudonym', c ->> '$.profile.bio',
    coalesce((c ->> '$.profile.displayUsernamePublic')::BOOLEAN, false),
    coalesce((c ->> '$.profile.isMod')::BOOLEAN, false),
    coalesce((c ->> '$.profile.isCreator')::BOOLEAN, false),
    true
FROM {{screened_comments}}
WHERE reason IS NULL AND author NOT IN (SELECT address FROM stored_profiles)
QUALIFY row_number() OVER (PARTITION BY author ORDER BY seq) = 1

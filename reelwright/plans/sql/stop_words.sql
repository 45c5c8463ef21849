-- The English words too common to search for.
SELECT unnest(string_split(
    'a an and are as at be but by for if in into is it no not of on or such that the their then there these they '
    || 'this to was will with', ' ')) AS term

"""Value lists for generating synthetic user profiles. Hostnames use reserved example domains."""

FIRST_NAMES = (
    "Ada",
    "Alba",
    "Amara",
    "Anders",
    "Anika",
    "Arlo",
    "Astrid",
    "Basil",
    "Bruno",
    "Caius",
    "Celeste",
    "Cleo",
    "Cormac",
    "Dagny",
    "Dario",
    "Delphine",
    "Eamon",
    "Elio",
    "Esme",
    "Fabian",
    "Farah",
    "Freya",
    "Gideon",
    "Greta",
    "Hamish",
    "Hana",
    "Hugo",
    "Idris",
    "Imogen",
    "Ines",
    "Ivo",
    "Jasper",
    "Juno",
    "Kaito",
    "Kamala",
    "Lars",
    "Leila",
    "Linus",
    "Lorcan",
    "Maeve",
    "Malik",
    "Mira",
    "Nadia",
    "Nico",
    "Noor",
    "Odile",
    "Omar",
    "Otis",
    "Paloma",
    "Petra",
    "Quentin",
    "Rafael",
    "Rosalind",
    "Rufus",
    "Sana",
    "Selma",
    "Soren",
    "Tamsin",
    "Tariq",
    "Una",
    "Viggo",
    "Wren",
    "Yara",
    "Zoltan",
)
LAST_NAMES = (
    "Abara",
    "Achterberg",
    "Bellweather",
    "Birchall",
    "Castellan",
    "Cordery",
    "Dunmore",
    "Eastlake",
    "Ekwueme",
    "Fairbrass",
    "Fenwick",
    "Galloway",
    "Halloran",
    "Hartigan",
    "Ibarra",
    "Ishikawa",
    "Jessop",
    "Kowalczyk",
    "Larkspur",
    "Lindqvist",
    "Marchetti",
    "Mbeki",
    "Navarre",
    "Northcott",
    "Okonkwo",
    "Oyelaran",
    "Pellerin",
    "Quarrie",
    "Rasmussen",
    "Redfern",
    "Sandoval",
    "Szabo",
    "Thackeray",
    "Tolliver",
    "Underhill",
    "Valdane",
    "Varga",
    "Whitlock",
    "Yardley",
    "Zelenka",
)
GENDERS = ("male", "female")
ROLES = ("admin", "moderator", "user")
BLOOD_GROUPS = ("A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-")
EYE_COLORS = (
    "Charcoal",
    "Dark brown",
    "Ice blue",
    "Light brown",
    "Olive",
    "Sea green",
    "Slate",
)
HAIR_COLORS = ("Auburn", "Black", "Blond", "Chestnut", "Ginger", "Silver")
HAIR_TYPES = ("Braided", "Cropped", "Curly", "Straight", "Wavy")

STREETS = (
    "Alder Way",
    "Beacon Road",
    "Canal Walk",
    "Chapel Lane",
    "Foundry Row",
    "Harbor Drive",
    "Juniper Court",
    "Kiln Lane",
    "Lantern Avenue",
    "Meadow Close",
    "Mill Road",
    "Orchard Terrace",
    "Quarry Hill",
    "Station Parade",
    "Willow Bend",
)
CITIES = (
    "Albany",
    "Ann Arbor",
    "Asheville",
    "Boise",
    "Boulder",
    "Burlington",
    "Cheyenne",
    "Duluth",
    "Eugene",
    "Fargo",
    "Flagstaff",
    "Knoxville",
    "Madison",
    "Missoula",
    "Omaha",
    "Providence",
    "Reno",
    "Savannah",
    "Spokane",
    "Tulsa",
)
STATES = (
    "Arizona",
    "Colorado",
    "Delaware",
    "Idaho",
    "Kentucky",
    "Louisiana",
    "Montana",
    "Oregon",
    "Utah",
    "Vermont",
)
COUNTRY = "United States"

UNIVERSITIES = (
    "Ashgrove University",
    "Bayfield Institute of Technology",
    "Cold Spring College",
    "Eastmere University",
    "Granite Valley State University",
    "Highmoor Polytechnic",
    "Lakehaven University",
    "Redcliff School of Economics",
    "Three Rivers College",
    "Westharbor University",
)
DEPARTMENTS = (
    "Accounting",
    "Analytics",
    "Compliance",
    "Design",
    "Facilities",
    "Logistics",
    "Procurement",
    "Quality",
    "Security",
    "Training",
)
JOB_TITLES = (
    "Apprentice",
    "Architect",
    "Auditor",
    "Buyer",
    "Consultant",
    "Coordinator",
    "Director",
    "Planner",
    "Team Lead",
    "Technician",
)
COMPANY_SUFFIXES = ("Group", "Holdings", "Partners", "Works")

CARD_TYPES = (
    "American Express",
    "Discover",
    "JCB",
    "Maestro",
    "Mastercard",
    "RuPay",
    "Visa",
)
CURRENCIES = ("BRL", "EUR", "GBP", "INR", "JPY", "MXN", "SEK", "USD")
BANK_COUNTRIES = ("DE", "ES", "NL", "SE")

EMAIL_DOMAIN = "example.com"
IMAGE_BASE_URL = "https://images.example.com/avatars/"
USER_AGENT = "Mozilla/5.0 (X11; Linux x86_64; rv:128.0) Gecko/20100101 Firefox/128.0"
COIN = "Ether"
COIN_NETWORK = "Ethereum"
